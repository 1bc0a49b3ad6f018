"""Binary format for token records. All numbers are little-endian.

Records use TFRecord framing::

    uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload

Each payload encodes one document::

    int64 doc_id | uint8 1 if it has an id | uint8 bytes per token, 2 or 4 | token ids

An index file holds one ``INDEX_ENTRY_DTYPE`` entry per record, so any record can be read with a single seek.
"""

import struct
from collections.abc import Sequence

import numpy as np

from shelfcast.llm.crc32c import crc32c

# A framed record's byte offset in its file, its size in bytes, and the number of tokens before it in that file.
INDEX_ENTRY_DTYPE = np.dtype([("offset", "<i8"), ("size", "<i8"), ("start", "<i8")])

_DOCUMENT_HEADER_FORMAT = "<q?B"
# TFRecord's CRC masking constant. A CRC over data that contains unmasked CRCs would be weak.
_CRC_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def _masked_crcs(messages: Sequence[bytes]) -> list[bytes]:
    crcs = crc32c(messages)
    return [
        struct.pack("<I", crc)
        for crc in ((crcs >> 15 | crcs << 17) + np.uint32(_CRC_MASK_DELTA)).tolist()
    ]


def serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return (
        struct.pack(_DOCUMENT_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )


def deserialize(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, width = struct.unpack_from(_DOCUMENT_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_DOCUMENT_HEADER_FORMAT)
    )


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    parts = zip(
        lengths, _masked_crcs(lengths), payloads, _masked_crcs(payloads), strict=True
    )
    return list(map(b"".join, parts))


def unframe_records(records: Sequence[bytes]) -> list[bytes]:
    """Return the payloads of framed records. Raises ``CorruptRecordError`` if any length or checksum is invalid."""
    payloads = [record[12:-4] for record in records]
    if min(map(len, payloads)) < struct.calcsize(
        _DOCUMENT_HEADER_FORMAT
    ) or frame_records(payloads) != list(records):
        raise CorruptRecordError("A token record is cut short or fails its checksum.")
    return payloads
