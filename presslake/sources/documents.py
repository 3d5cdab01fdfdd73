"""Versioned storage for small JSON documents, such as model metadata. Earlier versions remain readable."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from presslake.errors import MissingInputError
from presslake.sources import folders

DOCUMENT_FILE = "document.json"
VERSION_PREFIX = "version="


@dataclass(frozen=True)
class StoredDocument:
    """A versioned document under `path`. Each version has its own folder, so a saved model can pin one."""

    spark: SparkSession
    path: str

    def next_folder(self) -> str:
        """Return the folder for the next version, where its related files can be written."""
        return self._folder(max(self._versions(), default=-1) + 1)

    def replace(self, content: dict, folder: str | None = None) -> str:
        """Write `content` as the current version, in `folder` if one was already chosen, and return the folder."""
        folder = folder or self.next_folder()
        folders.create_json_atomically(self.spark, f"{folder}/{DOCUMENT_FILE}", content)
        return folder

    def current_folder(self) -> str | None:
        """Return the folder of the latest committed version, or None if there is none."""
        newest_first = map(self._folder, sorted(self._versions(), reverse=True))
        return next(
            (
                folder
                for folder in newest_first
                if folders.exists(self.spark, f"{folder}/{DOCUMENT_FILE}")
            ),
            None,
        )

    def _versions(self) -> list[int]:
        names = folders.list_child_names(self.spark, self.path)
        return [
            int(name.removeprefix(VERSION_PREFIX))
            for name in names
            if name.startswith(VERSION_PREFIX)
        ]

    def _folder(self, version: int) -> str:
        return folders.qualify_path(
            self.spark, f"{self.path}/{VERSION_PREFIX}{version}"
        )


def read_document(spark: SparkSession, folder: str) -> dict:
    """Read the document version stored in `folder`."""
    path = f"{folder}/{DOCUMENT_FILE}"
    if not folders.exists(spark, path):
        raise MissingInputError(f"Nothing is saved at {folder}.")
    return folders.read_json(spark, path)
