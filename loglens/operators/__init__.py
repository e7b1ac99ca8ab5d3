"""DataFrame -> DataFrame steps that compose with ``DataFrame.transform``.

* ``records``: parse lines into positional fields, keep valid records,
  errors or matches, collapse repeated deliveries, add time of day, bucket,
  interval label and token length.
* ``reports``: counts per level, bucket and level, matching errors per
  bucket, rankings and maxima, with partial aggregation and late labels.
* ``joins``: side-table joins behind a size check.
"""
