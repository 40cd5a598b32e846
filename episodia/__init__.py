"""Longitudinal treatment-episode analytics on Spark.

The package turns dated clinical records (prescriptions, measurements, coded
events, hospital admissions and deaths) into treatment episodes, combination
periods and one wide analysis row per episode.

Layout:

* ``sources``   declared-schema table reads, ingestion with quarantine,
                lineage-cutting materialisation and upserts.
* ``functions`` column expressions (dates, unit conversions, eGFR, staging).
* ``operators`` reusable ``DataFrame -> DataFrame`` building blocks
                (episode bounds, state reconstruction, range joins, runs,
                category rules, prefix matching).
* ``plans``     the analysis jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` incremental versions of two jobs on Structured Streaming.
"""

__all__ = ["CLASSES"]

# Drug classes in the order used for column suffixes and combination labels.
CLASSES = ["Acarbose", "DPP4", "Glinide", "GLP1", "MFN", "SGLT2", "SU", "TZD", "INS"]
