"""Write text files with custom file names, which Spark's writers don't support."""

from __future__ import annotations

import itertools
import operator
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path. PyArrow loads its own credentials, not Spark's."""
    try:
        return fs.FileSystem.from_uri(
            quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
        )
    except (pa.ArrowException, OSError) as error:
        raise ValueError(
            f"Named files are written by PyArrow, which can't open {folder}: {error}"
        ) from error


def write_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Stream (`file_name`, `text`) rows, already sorted by file name, to `folder` and yield the names written.

    Each file is written to a temporary path and then renamed, so failed or retried tasks never publish partial files.
    """
    file_system, root = resolve_filesystem(folder)
    file_system.create_dir(root)
    rows = (
        row
        for batch in batches
        for row in zip(batch["file_name"].to_pylist(), batch["text"].to_pylist())
    )
    for name, file_rows in itertools.groupby(rows, key=operator.itemgetter(0)):
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"{name!r} is not a plain file name")
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for _, text in file_rows:
                file.write(text.encode())
        file_system.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"file_name": [name]})
