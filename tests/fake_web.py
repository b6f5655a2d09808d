"""A fake ``urlopen`` that serves synthetic files from memory without network access."""

import io
import zlib
from dataclasses import dataclass
from urllib.error import HTTPError
from urllib.request import Request


class FakeResponse(io.BytesIO):
    def __init__(self, body: bytes, status: int, headers: dict[str, str]):
        super().__init__(body)
        self.status = status
        self.headers = headers


@dataclass
class FakeWeb:
    files: dict[str, bytes]
    serves_ranges: bool = True
    tells_size: bool = True
    cut_off_at: int | None = None

    def __call__(self, request: Request, timeout: float) -> FakeResponse:
        url = request.full_url
        if url not in self.files:
            raise HTTPError(url, 404, "Not Found", None, io.BytesIO(b"<html>, sorry"))
        body = self.files[url]
        headers = {"ETag": f'"{zlib.crc32(body)}"'}
        if request.get_header("If-match", headers["ETag"]) != headers["ETag"]:
            raise HTTPError(url, 412, "Precondition Failed", None, io.BytesIO())
        if self.serves_ranges and request.has_header("Range"):
            start = int(
                request.get_header("Range").removeprefix("bytes=").removesuffix("-")
            )
            headers["Content-Range"] = f"bytes {start}-{len(body) - 1}/{len(body)}"
            return FakeResponse(body[start : self.cut_off_at], 206, headers)
        if self.tells_size:
            headers["Content-Length"] = str(len(body))
        return FakeResponse(body[: self.cut_off_at], 200, headers)
