"""Minimal image codecs implemented from the format specifications, independently of the JVM codecs.

Images are `height x width x channels` arrays in greyscale, RGB or RGBA.
"""

from __future__ import annotations

import functools
import struct
import zlib

import numpy as np

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_ZIGZAG = sorted(
    range(64), key=lambda i: (i // 8 + i % 8, i // 8 if (i // 8 + i % 8) % 2 else i % 8)
)
_DCT_BASIS = np.cos(
    np.outer(2 * np.arange(8) + 1, np.arange(8)) * np.pi / 16
) * np.where(np.arange(8), 0.5, 8**-0.5)


def encode_png(pixels: np.ndarray, palette: np.ndarray | None = None) -> bytes:
    def pack_chunk(chunk_type: bytes, body: bytes) -> bytes:
        return (
            struct.pack(">I", len(body))
            + chunk_type
            + body
            + struct.pack(">I", zlib.crc32(chunk_type + body))
        )

    height, width, channels = pixels.shape
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    header = pack_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
    )
    palette_chunk = b"" if palette is None else pack_chunk(b"PLTE", palette.tobytes())
    data = pack_chunk(
        b"IDAT", zlib.compress(b"".join(b"\0" + row.tobytes() for row in pixels))
    )
    return _PNG_SIGNATURE + header + palette_chunk + data + pack_chunk(b"IEND", b"")


def encode_bmp(pixels: np.ndarray, top_down: bool = False) -> bytes:
    height, width, _ = pixels.shape
    data = b"".join(
        row[:, ::-1].tobytes() + bytes(width % 4)
        for row in (pixels if top_down else pixels[::-1])
    )
    info_header = struct.pack(
        "<IiiHHII16x", 40, width, -height if top_down else height, 1, 24, 0, len(data)
    )
    return b"BM" + struct.pack("<I4xI", 54 + len(data), 54) + info_header + data


def encode_flat_jpeg(blocks: np.ndarray, comment: bytes = b"") -> bytes:
    """Encode a baseline JPEG in which each element of `blocks` (Y or YCbCr) fills a solid 8 x 8 pixel block."""

    def pack_segment(marker: int, body: bytes) -> bytes:
        return struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body

    rows, columns, channels = blocks.shape
    bits = ""
    for dc_diff in (
        np.diff(blocks.reshape(-1, channels).astype(int) - 128, axis=0, prepend=0)
        .ravel()
        .tolist()
    ):
        size = abs(dc_diff).bit_length()
        bits += (
            f"{size:04b}"
            + (
                f"{dc_diff if dc_diff > 0 else dc_diff + 2**size - 1:0{size}b}"
                if size
                else ""
            )
            + "0"
        )
    bits += "1" * (-len(bits) % 8)
    component_ids = range(1, channels + 1)
    parts = [
        pack_segment(0xE0, b"JFIF\0\1\1\0\0\1\0\1\0\0"),
        pack_segment(0xFE, comment),
        pack_segment(0xDB, bytes([0] + [8] * 64)),
        pack_segment(
            0xC0,
            struct.pack(">BHHB", 8, 8 * rows, 8 * columns, channels)
            + b"".join(bytes([n, 0x11, 0]) for n in component_ids),
        ),
        pack_segment(0xC4, bytes([0x00, 0, 0, 0, 9] + [0] * 12 + list(range(9)))),
        pack_segment(0xC4, bytes([0x10, 1] + [0] * 15 + [0])),
        pack_segment(
            0xDA,
            bytes([channels])
            + b"".join(bytes([n, 0]) for n in component_ids)
            + bytes([0, 63, 0]),
        ),
        int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0"),
    ]
    return b"\xff\xd8" + b"".join(parts) + b"\xff\xd9"


@functools.cache
def decode(content: bytes | None) -> tuple[str, np.ndarray] | None:
    """Return the format name and pixels, or None if the bytes are not a complete, valid image."""
    formats = (
        ("jpeg", b"\xff\xd8", _read_jpeg),
        ("png", _PNG_SIGNATURE, _read_png),
        ("bmp", b"BM", _read_bmp),
    )
    for name, signature, reader in formats:
        if content and content.startswith(signature):
            try:
                return name, reader(content)
            except (IndexError, KeyError, ValueError, struct.error, zlib.error):
                return None
    return None


def decode_rgb(content: bytes | None) -> np.ndarray | None:
    if (decoded := decode(content)) is None:
        return None
    pixels = decoded[1]
    return pixels.repeat(3, axis=2) if pixels.shape[2] == 1 else pixels[:, :, :3]


def _read_bmp(content: bytes) -> np.ndarray:
    offset, _, width, height = struct.unpack_from("<IIii", content, 10)
    stride = 3 * width + width % 4
    rows = np.frombuffer(content, np.uint8, stride * abs(height), offset).reshape(
        -1, stride
    )
    return rows[:: -1 if height > 0 else 1, : 3 * width].reshape(-1, width, 3)[
        :, :, ::-1
    ]


def _read_png(content: bytes) -> np.ndarray:
    chunks, position = {}, 8
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, position)
        body, _ = struct.unpack_from(f">{length}sI", content, position + 8)
        chunks[chunk_type] = chunks.get(chunk_type, b"") + body
        position += length + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    channels = {0: 1, 2: 3, 3: 1, 6: 4}[colour_type]
    rows = [[0] * (width + 1) * channels]
    for filter_type, *scanline in (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        row = [0] * channels
        for i, value in enumerate(scanline):
            left, above, upper_left = row[i], rows[-1][i + channels], rows[-1][i]
            paeth = min(
                (left, above, upper_left),
                key=lambda predictor: abs(left + above - upper_left - predictor),
            )
            row.append(
                (value + (0, left, above, (left + above) // 2, paeth)[filter_type])
                % 256
            )
        rows.append(row)
    pixels = np.array(rows, np.uint8)[1:, channels:].reshape(height, width, channels)
    return (
        np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[pixels[:, :, 0]]
        if colour_type == 3
        else pixels
    )


def _read_jpeg(content: bytes) -> np.ndarray:
    """Decode a baseline JPEG. Assumes one table per segment, no chroma subsampling and no restart markers."""
    segments, position = {}, 2
    while 0xDA not in segments:
        marker, length = struct.unpack_from(">xBH", content, position)
        segments.setdefault(marker, []).append(
            struct.unpack_from(f"{length - 2}s", content, position + 4)[0]
        )
        position += length + 2
    scan = content[position : content.index(b"\xff\xd9", position)].replace(
        b"\xff\0", b"\xff"
    )
    reader = _BitReader("".join(f"{byte:08b}" for byte in scan))
    frame = segments[0xC0][0]
    table_selectors = segments[0xDA][0][2::2]
    height, width, channels = struct.unpack_from(">xHHB", frame)
    quant_tables = {table[0]: list(table[1:]) for table in segments[0xDB]}
    huffman_tables = {table[0]: _huffman_codes(table) for table in segments[0xC4]}

    blocks = np.zeros((-(-height // 8), -(-width // 8), channels, 64))
    for row, column, channel in np.ndindex(blocks.shape[:3]):
        block = blocks[row, column, channel]
        selector = table_selectors[channel]
        block[0], k = reader.number(reader.symbol(huffman_tables[selector >> 4])), 1
        while k < 64 and (
            symbol := reader.symbol(huffman_tables[0x10 | selector & 15])
        ):
            k += symbol >> 4
            block[k], k = reader.number(symbol & 15), k + 1
    blocks[..., 0] = (
        blocks[..., 0].reshape(-1, channels).cumsum(axis=0).reshape(blocks.shape[:3])
    )
    blocks[..., _ZIGZAG] = blocks * [quant_tables[table_id] for table_id in frame[8::3]]
    samples = (
        _DCT_BASIS @ blocks.reshape(*blocks.shape[:3], 8, 8) @ _DCT_BASIS.T
    ).transpose(0, 3, 1, 4, 2)
    planes = _to_uint8(
        samples.reshape(8 * len(blocks), -1, channels)[:height, :width] + 128
    )
    if channels == 1:
        return planes
    ycbcr_to_rgb = np.array([[1, 0, 1.402], [1, -0.34414, -0.71414], [1, 1.772, 0]])
    return _to_uint8((planes - np.array([0.0, 128, 128])) @ ycbcr_to_rgb.T)


def _to_uint8(values: np.ndarray) -> np.ndarray:
    return np.floor(values + 0.5).clip(0, 255).astype(np.uint8)


def _huffman_codes(table: bytes) -> dict[str, int]:
    codes, code, symbols = {}, 0, iter(table[17:])
    for length, count in enumerate(table[1:17], start=1):
        for offset in range(count):
            codes[f"{code + offset:0{length}b}"] = next(symbols)
        code = 2 * (code + count)
    return codes


class _BitReader:
    def __init__(self, text: str):
        self._text, self._position = text, 0

    def _next(self) -> str:
        self._position += 1
        return self._text[self._position - 1]

    def symbol(self, codes: dict[str, int]) -> int:
        code = self._next()
        while code not in codes:
            code += self._next()
        return codes[code]

    def number(self, size: int) -> int:
        bits = "".join(self._next() for _ in range(size))
        return 0 if not size else int(bits, 2) - (bits[0] == "0") * (2**size - 1)
