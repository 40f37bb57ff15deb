"""Loan-risk classification and market-basket mining on Apache Spark.

The steps of the two main jobs can be imported from here. Everything else is in the subpackages.
"""

import sys

from pyspark import cloudpickle

from lendcart.functions.encoding import encode_indicator
from lendcart.functions.numbers import cast_strict
from lendcart.jobs.loan_risk import assess_loans, run_loan_risk
from lendcart.jobs.market_basket import basket_report, run_market_basket
from lendcart.loans import FEATURES, LOAN_SPEC, encode_loans
from lendcart.operators.mining.baskets import clean_baskets, split_baskets
from lendcart.operators.mining.itemsets import format_itemsets, frequent_itemsets
from lendcart.operators.models.classifiers import (
    assemble_features,
    fit_linear_svm,
    fit_logistic,
    fit_random_forest,
    score,
)
from lendcart.operators.records import (
    Field,
    RecordSpec,
    drop_incomplete,
    encode_records,
    select_positions,
)
from lendcart.operators.reporting import accuracy, class_counts, ids_by_class, preview
from lendcart.operators.splits import split_train_test
from lendcart.sources.id_lists import write_ids
from lendcart.sources.tables import scan_table
from lendcart.sources.text import scan_lines

__version__ = "0.1.0"

__all__ = [
    "FEATURES",
    "LOAN_SPEC",
    "Field",
    "RecordSpec",
    "accuracy",
    "assemble_features",
    "assess_loans",
    "basket_report",
    "cast_strict",
    "class_counts",
    "clean_baskets",
    "drop_incomplete",
    "encode_indicator",
    "encode_loans",
    "encode_records",
    "fit_linear_svm",
    "fit_logistic",
    "fit_random_forest",
    "format_itemsets",
    "frequent_itemsets",
    "ids_by_class",
    "preview",
    "run_loan_risk",
    "run_market_basket",
    "scan_lines",
    "scan_table",
    "score",
    "select_positions",
    "split_baskets",
    "split_train_test",
    "write_ids",
]

# Pickle helpers used in tasks by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
