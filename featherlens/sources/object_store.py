"""An object store reached through ``pyarrow``: a bucket (``s3://``, ``gs://``) or a folder that serves a site."""

from __future__ import annotations

import sys
from contextlib import suppress

from pyspark import cloudpickle

# Sent to executors by value, so that they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FolderStore:
    """Objects as files below ``root``, with their keys as paths.

    On S3 content type, cache policy and ACL are stored with the object; plain folders have no place for them.
    """

    def __init__(self, root: str):
        self.root = root

    def _at(self, key: str):
        from pyarrow import fs

        if self.root.startswith("file:"):
            files, base = fs.LocalFileSystem(), "/" + self.root.removeprefix("file:").lstrip("/")
        elif "://" in self.root:
            files, base = fs.FileSystem.from_uri(self.root)
        else:
            files, base = fs.LocalFileSystem(), self.root
        return files, f"{base.rstrip('/')}/{key}"

    def put_object(
        self, key: str, body: bytes, content_type: str, cache_control: str, acl: str | None = None
    ) -> None:
        files, path = self._at(key)
        if files.type_name == "local":
            files.create_dir(path.rpartition("/")[0], recursive=True)
        about = {"Content-Type": content_type, "Cache-Control": cache_control} | ({"ACL": acl} if acl else {})
        # Without compression, or files named *.gz would be packed once more.
        with files.open_output_stream(path, compression=None, metadata=about) as out:
            out.write(body)

    def get_object(self, key: str) -> bytes:
        files, path = self._at(key)
        with files.open_input_stream(path, compression=None) as stored:
            return stored.read()

    def delete_objects(self, keys: list[str]) -> None:
        """Delete the objects. Folder markers (keys ending in ``/``) stay, since here they are the folders themselves."""
        for key in keys:
            if key.endswith("/"):
                continue
            files, path = self._at(key)
            with suppress(FileNotFoundError):  # a repeated task finds it gone
                files.delete_file(path)
