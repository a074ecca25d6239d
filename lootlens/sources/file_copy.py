"""Copy Parquet files byte for byte on the executors to avoid re-encoding them."""

import shutil
import uuid
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq

from lootlens.sources.location import Location, StagingFolder

_FILES_PER_TASK = 64


def copy_files(
    source: Location, relative_paths: Sequence[str], target: StagingFolder
) -> None:
    """Copy files, given relative to ``source``, between two mounted directories. An unreadable file fails the job.

    Each copy is verified with a full read before being renamed into place, so tasks can safely fail or run twice.
    """
    source_dir = source.mounted_path()
    target_dir = target.mounted_path()

    def copy_file(relative_path: str) -> None:
        source_path = Path(source_dir, relative_path)
        target_path = Path(target_dir, relative_path)
        temp_path = Path(target_dir, f"_{uuid.uuid4().hex}")
        shutil.copy(source_path, temp_path)
        with pq.ParquetFile(temp_path, page_checksum_verification=True) as parquet_file:
            parquet_file.scan_contents()
        target_path.parent.mkdir(exist_ok=True)
        temp_path.replace(target_path)
        # Hadoop stores checksums in a sidecar .crc file and verifies every read against it.
        if (crc_path := source_path.with_name(f".{source_path.name}.crc")).exists():
            shutil.copy(crc_path, temp_path)
            temp_path.replace(target_path.with_name(crc_path.name))

    sc = source.spark.sparkContext
    num_tasks = max(
        min(len(relative_paths), sc.defaultParallelism),
        len(relative_paths) // _FILES_PER_TASK + 1,
    )
    sc.parallelize(relative_paths, num_tasks).foreach(copy_file)
