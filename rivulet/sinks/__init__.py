"""Writers: text report folders, Kafka topics, keyed response tables and the count ledger."""
