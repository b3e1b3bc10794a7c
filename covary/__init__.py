"""covary: does a daily event count move with outside measurements?

Spark DataFrame operators that land an incident log and two daily weather
series, align them into a per-area daily panel, and test for association
(t-tests, Pearson, Spearman and Kendall correlations with p-values, yearly
trend lines).  Every operator is a function from DataFrame to DataFrame, so
they compose with ``DataFrame.transform`` and run on any cluster size.
"""

import sys

from pyspark import cloudpickle

# The few steps that run Python on executors (page and file parsing, YAML
# output, the feed walk inside a block and the band percentiles) are shipped with their code, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
