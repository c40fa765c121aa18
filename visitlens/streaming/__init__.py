"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Visits can arrive months late and must still be counted, so no job uses a watermark, and results
are independent of micro-batch boundaries. Each job processes the files added since its last run
with the same ``out_dir`` and returns its table. To run a job continuously, pass the result of the
module's ``build_*_writer`` to :func:`visitlens.streaming.runner.start`.
"""
