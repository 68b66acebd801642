"""Atomically publish versions (editions) of a folder without deleting or overwriting data.

    FOLDER/EDITION/...          the output of one run
    FOLDER/_published/EDITION   an empty commit marker, written when the run succeeds

Readers use the latest published edition, so failed or incomplete runs are never visible and
in-progress reads of earlier editions are unaffected. Retention of old editions is up to the owner.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillscope.sources import files

log = logging.getLogger(__name__)

PUBLISH_MARKER_DIR = "_published"


def list_published_editions(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the published editions, oldest first."""
    return files.list_names(spark, files.join_path(folder, PUBLISH_MARKER_DIR))


def current(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published edition, or the folder itself if it has none."""
    return files.join_path(folder, *list_published_editions(spark, folder)[-1:])


def label_of(edition: str) -> str:
    """Extract the label from an edition name."""
    return edition.split("-", 1)[1].rsplit("-", 1)[0]


@contextmanager
def new_edition(spark: SparkSession, folder: str, label: str = "run") -> Iterator[str]:
    """Yield the path of a new edition and publish it if the block exits without an error."""
    last_version = max(
        (
            int(name.partition("-")[0])
            for name in list_published_editions(spark, folder)
        ),
        default=0,
    )
    edition_name = f"{last_version + 1:08d}-{label}-{uuid.uuid4().hex[:8]}"
    yield files.join_path(folder, edition_name)
    files.write_text(
        spark, files.join_path(folder, PUBLISH_MARKER_DIR, edition_name), ""
    )
    log.info("Published %s", files.join_path(folder, edition_name))
