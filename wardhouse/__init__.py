"""wardhouse: a Spark-native star-schema warehouse and report suite for inpatient discharge records.

The raw discharge export (33 text columns) is cleaned, keyed and loaded into
five dimensions and one encounter fact; integrity checks and fifteen market,
clinical, payer, demographic and outcome reports run over the warehouse.
Everything is a DataFrame function; see ``wardhouse.jobs`` for runnable jobs.
"""
