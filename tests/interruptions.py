"""Fault injection around the commit step, when a fully written table is moved into place."""

from contextlib import contextmanager
from unittest.mock import patch

from duecourse.storage.folder import Folder


class Stopped(Exception):
    pass


@contextmanager
def stop_before(*endings):
    """Raise ``Stopped`` before publishing any folder whose path ends with one of ``endings``."""
    original_move = Folder.move_to

    def move_or_raise(source, target):
        if target.path.endswith(endings):
            raise Stopped(target.path)
        original_move(source, target)

    with patch.object(Folder, "move_to", move_or_raise):
        yield


@contextmanager
def stop_after_each(ending):
    """Raise ``Stopped`` right after publishing each folder whose path ends with ``ending``."""
    original_move = Folder.move_to

    def move_then_raise(source, target):
        original_move(source, target)
        if target.path.endswith(ending):
            raise Stopped(target.path)

    with patch.object(Folder, "move_to", move_then_raise):
        yield
