"""tierline: customer profiling, scoring and threshold calibration on Spark.

From an ERP's parties, sales movements and receivables ledger, tierline
builds one profile per active customer (revenue, purchase frequency, units,
brand mix, business-day-aware payment punctuality, delinquency and credit
use), scores each profile on five banded criteria into a weighted 0-10 score
and a tier, suggests new band thresholds from the population of stored
profiles, and publishes profiles as JSON result files and keyed upserts.

Everything is a DataFrame function; see `tierline.plans.jobs` for the
reports over one snapshot folder.
"""

__version__ = "0.1.0"
