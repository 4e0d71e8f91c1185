"""Keep tables up to date from change data capture (CDC) streams.

Changes can arrive arbitrarily late, so a watermark can't be used to expire state. The jobs therefore keep state in
their tables rather than in Spark's state store, and every write is idempotent.
"""
