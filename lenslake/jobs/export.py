"""Export the image files referenced by search hits, which contain only paths."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lenslake.runtime.workspace import checkpoint_dataframe, releasing_checkpoints
from lenslake.sources.folders import read_files
from lenslake.sources.listing import stat_files
from lenslake.sources.parquet import write_parquet


@dataclass(frozen=True)
class ExportResult:
    """The exported `pictures` (file_path, length, content) and the file_path of each `missing` file."""

    pictures: DataFrame
    missing: DataFrame


@releasing_checkpoints()
def export_images(
    hits: DataFrame, folder: str, destination: str, path_col: str = "file_path"
) -> ExportResult:
    """Copy each distinct file referenced by `hits`, unmodified, into a table under a new `destination`.

    No folders are listed and no other files are opened. Paths that escape `folder` are reported as missing.
    """
    paths_df = checkpoint_dataframe(
        hits.select(col(path_col).alias("file_path")).dropna().distinct()
    )
    files_df = read_files(checkpoint_dataframe(stat_files(paths_df, folder)), folder)
    images_df = write_parquet(
        files_df.select("file_path", "length", "content"), f"{destination}/pictures"
    )
    return ExportResult(
        images_df,
        write_parquet(
            paths_df.join(images_df, "file_path", "left_anti"), f"{destination}/missing"
        ),
    )
