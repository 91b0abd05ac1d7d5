"""Structured Streaming jobs: live current-state tables, live reports with
retraction, the duration matcher in event-time order, stage jobs and the
record decoder.  Every job takes its source, target and checkpoint folder as
arguments and writes through idempotent sinks, so a replayed micro-batch
rewrites its own output and a restart resumes without loss or double counts."""
