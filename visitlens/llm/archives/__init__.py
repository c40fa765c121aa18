"""ZIP-packaged web archives (WACZ): WARC members stored without ZIP compression, plus indexes.

Tasks open packages through PyArrow, so they can be on a shared disk, HDFS, S3 or GCS.
"""
