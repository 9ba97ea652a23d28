"""Read and append to external warehouse tables through any Spark data source."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExternalTable:
    """An external warehouse table with its data source format and connection options."""

    name: str
    format: str = "jdbc"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame) -> bool:
        """Append rows from the executors. If no connection options are set, warn, skip the write and return False."""
        if not self.options:
            log.warning(
                "No warehouse connection is configured; nothing was written to %s",
                self.name,
            )
            return False
        df.write.format(self.format).options(**self._all_options()).mode(
            "append"
        ).save()
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""
        return spark.read.format(self.format).options(**self._all_options()).load()

    def _all_options(self) -> dict[str, str]:
        return {"dbtable": self.name, **self.options}
