"""Single-pass approximate aggregations over the ledger that shuffle only fixed-size sketches."""
