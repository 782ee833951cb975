"""Publish staged extracts to the archive, including on storage without atomic renames.

Object stores can't rename a directory atomically, so marker files are written before and after the
move. The start marker records the staging directory, so any retry resumes from it instead of
staging another. The completion marker is written last. Batch readers skip directories that have
only the start marker, and a stream that picks up files as they appear reads each exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from orderloom.sources.files import Location

STAGING_DIR = "_unfinished"

_BEGUN, _FINISHED = "_PUBLISHING", "_PUBLISHED"


def recover_if_published(target: Location) -> bool:
    """Complete any interrupted publish to ``target`` and return whether it contains data files."""
    if (target / _BEGUN).exists():
        _finish_publish(target)
    return any(not name.startswith(("_", ".")) for name in target.names())


def publish(staging_path: Location, target: Location) -> None:
    """Move a directory staged under ``<archive>/_unfinished`` to ``<archive>/<date>/<extract>``."""
    (target / _BEGUN).create_text(staging_path.name)
    _finish_publish(target)


def list_started_extracts(paths: Sequence[Location]) -> set[str]:
    """Return ``/<date>/<extract>/`` for each extract whose publish is in progress or complete."""
    return _list_extracts_with_marker(paths, _BEGUN)


def list_finished_extracts(paths: Sequence[Location]) -> set[str]:
    return _list_extracts_with_marker(paths, _FINISHED)


def _finish_publish(target: Location) -> None:
    if (target / _FINISHED).exists():
        return
    staging_path = target.parent.parent / STAGING_DIR / (target / _BEGUN).read_text()
    existing_names = set(target.names())
    for name in staging_path.names():
        if name not in existing_names and not name.startswith(("_", ".")):
            (staging_path / name).move_to(target / name)
    (target / _FINISHED).create_text("")


def _list_extracts_with_marker(paths: Sequence[Location], marker: str) -> set[str]:
    """List extracts containing ``marker``. Each path may be an archive, date or extract directory."""
    patterns = [
        path / f"{prefix}{marker}" for path in paths for prefix in ("", "*/", "*/*/")
    ]
    extract_dirs = [
        marker_path.parent for pattern in patterns for marker_path in pattern.matches()
    ]
    return {
        f"/{extract_dir.parent.name}/{extract_dir.name}/"
        for extract_dir in extract_dirs
    }
