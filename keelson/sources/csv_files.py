"""Reading the delivered CSV files directly: daily AIS files and the port index.

Daily AIS files go through the same line parser as the landing table, so
header binding by name, null tokens, quoting and integer quirks are
handled identically.  The port index is read with every cell as text,
quotes escaped by doubling and nothing trimmed, so whitespace-only sizes
survive, then typed by column name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.landing import NULL_TOKENS, landing_pings, read_landing_files

# Port index columns read as numbers or dates (by normalised header name); all others stay text.
PORT_TYPES = {
    "port_number": "bigint",
    "latitude": "double",
    "longitude": "double",
    "channel_depth_m": "double",
    "max_vessel_length_m": "double",
    "last_updated": "date",
}


def read_ais_csv(spark: SparkSession, location: str, glob: str = "*.csv") -> DataFrame:
    """Typed pings of every daily AIS CSV file under ``location``, with the file's day as ais_date."""
    return landing_pings(read_landing_files(spark, location, glob))


# Headers of the delivered port index whose column has another name here.
PORT_RENAMES = {"world_port_index_number": "port_number"}


def normalised_name(header: str) -> str:
    """'Main Port Name' -> 'main_port_name': lower case, runs of non-alphanumerics as one underscore."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def read_ports_csv(spark: SparkSession, path: str) -> DataFrame:
    """The port index from its CSV file, columns named by normalised header, whitespace kept."""
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS if t])
    cols = []
    for original in raw.columns:
        name = normalised_name(original)
        name = PORT_RENAMES.get(name, name)
        cell = F.col(f"`{original}`")
        cell = F.when(F.array_contains(tokens, cell), F.lit(None).cast("string")).otherwise(cell)
        dtype = PORT_TYPES.get(name)
        cols.append((cell.try_cast(dtype) if dtype else cell).alias(name))
    return raw.select(*cols)
