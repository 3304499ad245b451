"""keelson: vessel-tracking (AIS) analytics as Spark DataFrame jobs.

The package loads daily AIS position archives, profiles and cleans them,
fuses them with a port index and hourly weather, and flags odd vessel
behaviour (signal gaps, loitering, impossible movement, conflicting
identities, port passes without arrival).  Every operator is a function
from DataFrames to a DataFrame so that Catalyst plans the whole job.

Subpackages:

* ``functions``  column expressions (geodesy, time keys, sentinels, CSV fields)
* ``sources``    readers for stored tables, landing CSV files, archives, weather
* ``operators``  profiling, cleaning, port and weather fusion, anomaly rules, reports
* ``plans``      end-to-end jobs that write tables (ingest, clean, detect, export)
* ``streaming``  Structured Streaming versions of ingest, alerts and traffic counts
"""

__version__ = "0.1.0"
