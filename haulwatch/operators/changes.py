"""Change data capture between two snapshots of a table keyed by vehicle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, equal_null, inline, isnull, lit, struct

from haulwatch.functions.conditions import all_of, first_match


def join_snapshots(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Full outer join on `vehicle_id` into `old` and `new` structs, null for a missing side."""
    image = struct(*columns)
    return new.select("vehicle_id", image.alias("new")).join(
        old.select("vehicle_id", image.alias("old")), "vehicle_id", "full"
    )


def diff_snapshots(
    before: DataFrame,
    after: DataFrame,
    compared: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the inserts, deletes and updates that turn `before` into `after`.

    A difference in any `compared` column is an update, which emits a preimage and a postimage
    row. `carried` columns are included in the output but not compared.
    """
    is_unchanged = all_of(equal_null(f"old.{name}", f"new.{name}") for name in compared)
    images = join_snapshots(before, after, [*compared, *carried])
    return explode_change_images(
        images.where(isnull("old") | isnull("new") | ~is_unchanged)
    )


def explode_change_images(images: DataFrame) -> DataFrame:
    """Explode the non-null `old` and `new` structs into rows tagged with their `change_type`."""
    insert_delete_cases = [
        (isnull("old"), array(_change_struct("insert", "new"))),
        (isnull("new"), array(_change_struct("delete", "old"))),
    ]
    update_images = array(
        _change_struct("update_preimage", "old"),
        _change_struct("update_postimage", "new"),
    )
    other_columns = images.drop("old", "new").columns
    changes = images.select(
        *other_columns, inline(first_match(insert_delete_cases, update_images))
    )
    return changes.select(*other_columns, "change_type", "image.*")


def _change_struct(change_type: str, image_column: str) -> Column:
    return struct(
        lit(change_type).alias("change_type"), col(image_column).alias("image")
    )
