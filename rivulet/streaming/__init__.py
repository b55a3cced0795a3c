"""Restartable Structured Streaming jobs. Each job takes its source, an output folder and a
checkpoint folder; progress (source offsets, operator state, batch ids) lives in the checkpoint,
so stopping and starting a job on the same folders neither loses nor repeats input."""
