"""claimlens: Spark jobs that turn captured pages of a paginated payment-queue
register into a claim ledger, and audit that ledger.

Every public job is a function from DataFrames (or table paths) to a DataFrame,
so it composes with the rest of a Spark pipeline and Catalyst plans it whole.
"""

__version__ = "0.1.0"
