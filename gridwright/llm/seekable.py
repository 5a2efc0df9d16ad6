"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can read the file as a single stream. Paths may be local
or URIs on any file system that Arrow supports, such as HDFS, S3 or GCS.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import quote, urlsplit

import pyarrow as pa
import zstandard
from pyarrow import fs

# The format's magic numbers, and the layouts of the seek table's header, entries and footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class BundleWriter:
    """Pack records into frames of about ``frame_bytes`` uncompressed bytes, never splitting a record."""

    def __init__(self, frame_bytes: int, level: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._content = bytearray()
        self._open_frame = bytearray()
        self._entries = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def save(self, folder: str, suffix: str) -> str:
        """Write the file and return its name.

        The name is a content hash and the write is atomic, so saving is idempotent: a task that runs twice rewrites
        the same file and never corrupts one that an index already references.
        """
        self._close_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._content += (
            struct.pack(_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        name = hashlib.sha256(self._content).hexdigest()[:32] + suffix
        file_system, path = _resolve_filesystem(folder)
        file_system.create_dir(path)
        temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            file.write(self._content)
        file_system.move(temp_path, f"{path}/{name}")
        return name

    def _close_frame(self) -> None:
        if self._open_frame:
            frame = self._compressor.compress(self._open_frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._open_frame)))
            self._content += frame
            self._open_frame.clear()


class BundleReader:
    """Load the seek table, then read individual frames on demand."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = max(file.size() - _FOOTER_BYTES, 0)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset).ljust(_FOOTER_BYTES)
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain Zstandard seek table")
        seek_table = file.read_at(
            n_frames * _ENTRY_BYTES, footer_offset - n_frames * _ENTRY_BYTES
        )
        self._starts = list(
            accumulate(
                (size for size, _ in struct.iter_unpack(_ENTRY, seek_table)), initial=0
            )
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        start, stop = self._starts[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(stop - start, start))


@contextmanager
def open_bundle(folder: str, name: str) -> Iterator[BundleReader]:
    file_system, path = _resolve_filesystem(folder)
    with file_system.open_input_file(f"{path}/{name}") as file:
        yield BundleReader(file)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path of ``folder``. Spark reads URIs literally, but Arrow needs percent-encoding."""
    return fs.FileSystem.from_uri(
        quote(folder, safe=":/@") if urlsplit(folder).scheme else folder
    )
