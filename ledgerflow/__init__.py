"""ledgerflow: a Spark-native ledger for personal-finance statement exports.

Statement CSVs from banks, cards, wallets and shops land in a drop zone, one folder per
account. ledgerflow types, cleans and fingerprints their records, tags duplicates, stores
per-account raw tables, normalises every account to one canonical ledger, matches card charges
to shop orders, and maintains a merchant dimension with category overrides and enrichment.
"""

__version__ = "0.1.0"
