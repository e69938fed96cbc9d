"""Arrays and queues that spill to disk when they exceed a memory budget.

Spill files are anonymous temporary files that are deleted on close, even if the process is killed.
No state outlives a task, so a failed task can simply be retried.
"""

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class SpillWorkspace:
    """The spill directory and the memory threshold that triggers spilling.

    Attributes:
        folder: A directory that tasks can write to. If None, all data stays in memory.
        memory_bytes: Maximum number of bytes a single array or queue keeps in memory.
    """

    folder: str | None
    memory_bytes: int = 4 << 20

    @property
    def step(self) -> int:
        """The number of items to process per batch."""
        return max(self.memory_bytes // 64, 1)

    def steps(self, length: int) -> list[slice]:
        return [
            slice(i, min(i + self.step, length)) for i in range(0, length, self.step)
        ]

    def holds(self, num_bytes: int) -> bool:
        return self.folder is None or num_bytes <= self.memory_bytes

    def new_file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, length: int, kind: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory budget."""
        if self.holds(length * np.dtype(kind).itemsize):
            return np.zeros(length, kind)
        with self.new_file() as file:
            return np.asarray(np.memmap(file, kind, "w+", shape=length))


class BucketQueue:
    """A priority queue for small integer priorities, with FIFO order within each priority.

    Items are rows of 2D arrays and are pushed and popped in batches.
    """

    def __init__(self, workspace: SpillWorkspace, kind: DTypeLike, columns: int):
        self._workspace = workspace
        self._kind = kind
        self._columns = columns
        self._buckets: dict[int, deque[bytes | tuple[int, int]]] = defaultdict(deque)
        self._file: BinaryIO | None = None
        self._in_memory = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._file:
            self._file.close()

    def push(self, priority: int, items: np.ndarray) -> None:
        payload = items.astype(self._kind, copy=False).tobytes()
        if self._workspace.holds(self._in_memory + len(payload)):
            self._in_memory += len(payload)
            self._buckets[priority].append(payload)
        else:
            self._file = self._file or self._workspace.new_file()
            self._buckets[priority].append(
                (self._file.seek(0, os.SEEK_END), len(payload))
            )
            self._file.write(payload)

    def drain(self, priority: int) -> Iterator[np.ndarray]:
        """Pop all items of a priority in batches, including any pushed during iteration."""
        bucket = self._buckets[priority]
        while bucket:
            chunks, num_items = [], 0
            while bucket and num_items < self._workspace.step:
                chunks.append(self._load(bucket.popleft()))
                num_items += len(chunks[-1])
            yield np.concatenate(chunks)

    def pop_all(self, priority: int) -> np.ndarray:
        """Pop all items of a priority as one array. Use only for buckets known to be small."""
        return np.concatenate(
            [np.zeros((0, self._columns), self._kind), *self.drain(priority)]
        )

    def _load(self, entry: bytes | tuple[int, int]) -> np.ndarray:
        if isinstance(entry, bytes):
            self._in_memory -= len(entry)
        else:
            self._file.seek(entry[0])
            entry = self._file.read(entry[1])
        return np.frombuffer(entry, self._kind).reshape(-1, self._columns)
