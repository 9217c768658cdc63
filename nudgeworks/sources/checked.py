"""Validated input rows, with support for quarantining invalid rows for inspection."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from nudgeworks.sources import storage


@dataclass(frozen=True)
class ValidatedRows:
    """Rows uniquely identified by ``key``, with a ``problem`` column that is null for valid rows.

    ``is_usable`` can be set to an equivalent predicate on the input columns, which is cheaper to evaluate.
    """

    rows: DataFrame
    key: tuple[str, ...]
    is_usable: str = field(default="problem IS NULL", kw_only=True)

    @property
    def usable(self) -> DataFrame:
        """The valid rows, without the ``problem`` column."""
        return self.rows.filter(self.is_usable).drop("problem")

    def quarantine(self, location: str) -> None:
        """Write the raw invalid rows and their validation errors, overwriting any existing quarantine table."""
        storage.write_table(
            self.rows.filter(f"({self.is_usable}) IS NOT TRUE").drop(
                "features", "code"
            ),
            location,
        )
