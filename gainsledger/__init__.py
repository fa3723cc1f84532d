"""Capital-gains withholding on Spark.

The package computes tax withheld at source on the share sales of a broker's
clients: it prices sales that arrived without a purchase, nets short- and
long-term gains and losses, carries balances through each calendar quarter,
applies banded rates and refunds, and produces journal postings, statements
and audit reports. Every operator is a DataFrame-to-DataFrame function that
handles all clients and days in one Spark job.
"""

__version__ = "0.1.0"
