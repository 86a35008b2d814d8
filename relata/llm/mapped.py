"""Arrays that one Spark job writes to a shared folder and the tasks of later jobs map into memory.

A task that runs again replaces its files with the same content. The folder must be one that all machines have mounted.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import DataFrame

from relata.session import scratch_path


def shared_folder(df: DataFrame, name: str) -> str:
    """A new folder under the session's checkpoint folder, as a path that every machine can open."""
    url = urlparse(scratch_path(df.sparkSession, name))
    if url.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped arrays need a mounted checkpoint folder, not {url.scheme}://")
    os.makedirs(url.path)
    return url.path


def save(folder: str, part: int, **arrays: np.ndarray) -> None:
    """Write one partition's arrays, each whole or not at all."""
    for name, array in arrays.items():
        draft = f"{folder}/{name}-{part:06d}.{uuid.uuid4().hex}.npy"
        np.save(draft, array)
        os.replace(draft, f"{folder}/{name}-{part:06d}.npy")


def stored(folder: str) -> dict[str, dict[int, np.ndarray]]:
    """All arrays in a folder by name and partition. Their content stays on disk until it is read."""
    found: dict[str, dict[int, np.ndarray]] = {}
    for file in sorted(os.listdir(folder)):
        name, _, part = file.removesuffix(".npy").partition("-")
        if part.isdigit():
            found.setdefault(name, {})[int(part)] = np.load(f"{folder}/{file}", mmap_mode="r")
    return found
