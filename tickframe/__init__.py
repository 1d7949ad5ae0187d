"""tickframe: futures tick-data research jobs as Spark DataFrame operators.

The library turns raw exchange day files into typed trades, cuts them into
labelled time or tick-count samples, encodes samples as Gramian angular
fields, Markov transition fields or standardised sequences, builds exact and
reproducible training splits, evaluates classifier scores and reports the
profit, drawdown and round-trip statistics of the resulting signals.

Every operator is a ``DataFrame -> DataFrame`` function (or a ``Column``
helper) so that Catalyst plans the whole job; nothing collects table data to
the Spark driver.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the library's own functions (pandas UDF bodies and the helpers they
# call) to Python workers by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
