"""Multi-step jobs that build, write and maintain tables.

Each job writes its tables to ``out_dir`` and can be rerun there after an interruption. If
``out_dir`` is omitted, it uses a new directory under ``spark.checkpoint.dir``.
"""
