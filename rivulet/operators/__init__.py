"""DataFrame -> DataFrame operators. Each composes with ``DataFrame.transform`` and works the
same on a batch table and, where it is stateless, on a stream."""
