"""Structured Streaming jobs.

Every job is a function `job(spark, source, output, live=False)`. `source` is a directory of input tables or a
`Topics`; `output` is the root of a `Warehouse`. In live mode, a job triggers a micro-batch every five seconds and
returns its running queries. Otherwise it processes the available data and stops. Both modes resume from the
checkpoints under `output`, and stored results do not depend on arrival delays, batch boundaries or restarts.
"""
