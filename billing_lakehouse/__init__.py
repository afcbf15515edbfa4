"""Hospital billing lakehouse on Spark.

Ingests two hospitals' patient, provider, encounter, charge and claim
tables plus the procedure-code list, cleans them (silver), models a star
schema with a type-2 patient history (gold), publishes every layer and
computes revenue-cycle KPIs and reports, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
