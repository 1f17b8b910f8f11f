"""Structured Streaming jobs, with state in either stored tables or Spark's state store.

``feeds``, ``readings`` and ``forecasts`` accept arbitrarily late rows, so a watermark cannot bound
their state. They keep it in stored tables instead: each micro-batch is merged by key and only the
affected results are recomputed. Merges are idempotent, which together with Spark's checkpoint gives
exactly-once results across restarts.

``pairing``, ``closing`` and ``repeats`` allow bounded lateness. They keep their state in Spark's
state store, where a watermark evicts it, and their output is final. They need their input roughly
in time order; ``replay`` streams a stored table to them in that order.
"""
