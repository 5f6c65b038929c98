"""tessera: batch news search and 3D image-cohort preparation as Spark DataFrame jobs.

Two workloads live side by side:

* search: nested news articles and a keyword query log become term statistics, DPH
  relevance scores and top-k rankings free of near-duplicate titles;
* volumes: image slabs become voxel tables that are split, normalised, resampled,
  augmented, scored tile by tile and evaluated by Dice overlap.

Every operator is a function from DataFrames to DataFrames, so Catalyst plans the
whole job; Python runs inside tasks only where Spark has no built-in (the Porter
stemmer on distinct tokens and a supplied tile predictor).
"""

__all__ = ["session", "tables"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers that cannot import
    it (other machines, another working directory) still run its UDFs."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
