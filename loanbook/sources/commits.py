"""Atomic writes to a plain folder, tracked by a commit log.

Each write goes to its own subfolder and becomes visible only once its empty marker file exists.
A job that fails mid-write therefore leaves the previous data readable, even on an object store
without atomic renames. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import SparkSession

from loanbook.sources.folders import list_folder, make_empty_file

COMMIT_COLUMN = "commit"
FULL, PART = "full", "part"


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the folder while this one was writing to it."""


class Commit(NamedTuple):
    """A completed write. A ``full`` commit supersedes all earlier ones; a ``part`` appends."""

    number: str
    kind: str
    attempt: str
    name: str

    @classmethod
    def new(cls, number: int, kind: str, name: str) -> Self:
        return cls(f"{number:010d}", kind, uuid4().hex[:12], name)

    @classmethod
    def from_label(cls, label: str) -> Self:
        return cls(*map(unquote, label.split(".", 3)))

    @property
    def label(self) -> str:
        """A file name that identifies the commit and sorts in commit order."""
        return quote(".".join(self), safe="")


@dataclass(frozen=True)
class CommitLog:
    """The log of committed writes to one folder."""

    spark: SparkSession
    folder: str

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        labels = list_folder(self.spark, f"{self.folder}/_commits")
        return [Commit.from_label(label) for label in labels]

    def live(self) -> list[Commit]:
        """Return the commits in the current snapshot: the latest full one and all later ones."""
        history = self.history()
        start = max(
            (i for i, commit in enumerate(history) if commit.kind == FULL), default=0
        )
        return history[start:]

    def superseded(self) -> list[Commit]:
        """Return the commits that no new reader needs; a retention policy may expire their files."""
        live_commits = self.live()
        return [
            commit
            for commit in self.history()
            if live_commits and commit < live_commits[0]
        ]

    def next_number(self) -> int:
        history = self.history()
        return int(history[-1].number) + 1 if history else 1

    def path(self, commit: Commit) -> str:
        return f"{self.folder}/{COMMIT_COLUMN}={commit.label}"

    def latest_path(self) -> str:
        """Return the data path of the latest commit."""
        history = self.history()
        if not history:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return self.path(history[-1])

    @contextmanager
    def writing(self, kind: str, name: str) -> Iterator[Commit]:
        """Yield a pending commit and publish it if the block exits without an error."""
        number = self.next_number()
        commit = Commit.new(number, kind, name)
        yield commit
        if self.next_number() != number:
            raise ConcurrentWriteError(f"{self.folder} takes one writer at a time")
        self._mark(commit)

    def write_series(
        self, writes: Iterable[tuple[str, Callable[[Commit], None]]]
    ) -> None:
        """Run named writes sequentially, publishing each as a ``part`` commit.

        The log is listed only twice, before the first write and after the last.
        """
        history = self.history()
        first_number = int(history[-1].number) + 1 if history else 1
        new_commits = []
        for number, (name, write_fn) in enumerate(writes, start=first_number):
            new_commits.append(Commit.new(number, PART, name))
            write_fn(new_commits[-1])
            self._mark(new_commits[-1])
        if [
            commit for commit in self.history() if int(commit.number) >= first_number
        ] != new_commits:
            raise ConcurrentWriteError(f"{self.folder} takes one writer at a time")

    def _mark(self, commit: Commit) -> None:
        make_empty_file(self.spark, f"{self.folder}/_commits/{commit.label}")
