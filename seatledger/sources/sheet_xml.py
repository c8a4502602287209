"""The rows of one SpreadsheetML file, read from a stream of bytes inside a task."""

import re
from collections.abc import Iterable, Iterator
from xml.parsers import expat

Row = list[dict[str, str]]

BATCH_BYTES = 1 << 20

# A plain cell has no Index, and its text stands in the file just as it is meant.
_ATTRIBUTES_PATTERN = r'(?:\s++[\w:]++(?<!Index)="[^"<>]*+")*+'
_CELL, _DATA = (rf"(?:\w++:)?+{name}" for name in ("Cell", "Data"))
_PLAIN_CELL_PATTERN = rf"<{_CELL}{_ATTRIBUTES_PATTERN}>\s*+<{_DATA}{_ATTRIBUTES_PATTERN}>[^<&\r]*+</{_DATA}>\s*+</{_CELL}>\s*+"
_PLAIN_CELLS_PATTERN = re.compile(
    f"({_PLAIN_CELL_PATTERN}(?:{_PLAIN_CELL_PATTERN})*+)".encode()
)
_PLAIN_TEXT_PATTERN = re.compile(f"<{_DATA}[^>]*+>([^<]*+)")


def is_well_formed(chunks: Iterable[bytes]) -> bool:
    """Whether the bytes are one XML document, with every prefix declared."""
    parser = expat.ParserCreate(namespace_separator="\x01")
    try:
        for chunk in chunks:
            parser.Parse(chunk)
        parser.Parse(b"", True)
    except (expat.ExpatError, LookupError, ValueError):
        return False
    return True


def iter_row_batches(chunks: Iterable[bytes]) -> Iterator[list[Row]]:
    """The Row elements of a well-formed file in order, about ``PIECE_BYTES`` of them at a time.

    A cell has its ``Index`` attribute, and the characters of its ``Data`` without any markup.
    Calls from the parser for each tag would take most of the time, so in a UTF-8 file without a
    DTD, the plain cells at the start of a Row are read in one step.
    """
    finished, started, texts, parents = [], [], [], [(None, None)]
    fed, last_markup, last_row, is_plain = 0, None, None, True

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal last_row
        name, (parent, holder) = tag.rpartition(":")[2], parents[-1]
        if name == "Data" and parent == "Cell" and "Data" not in holder:
            parents.append((name, (holder, len(texts))))
        elif name == "Cell" and parent == "Row":
            holder.append(
                {key.rpartition(":")[2]: value for key, value in attributes.items()}
            )
            holder[-1].pop("Data", None)
            parents.append((name, holder[-1]))
        elif name == "Row":
            last_row = parser.CurrentByteIndex
            started.append([])
            parents.append((name, started[-1]))
        else:
            parents.append((None, None))

    def end(tag: str) -> None:
        name, held = parents.pop()
        if name == "Data":
            cell, first = held
            cell["Data"] = "".join(texts[first:])
        elif not started or held is started[0]:
            finished.extend(started)
            started.clear()
            texts.clear()

    def plain_only_if(condition: bool) -> None:
        nonlocal is_plain
        is_plain &= condition

    def feed(content: bytes) -> None:
        nonlocal fed, last_markup
        if (place := content.rfind(b"<")) >= 0:
            last_markup = fed + place
        fed += len(content)
        parser.Parse(content)

    def read(part: bytes) -> None:
        # Zero bytes give away UTF-16, which need not be declared.
        plain_only_if(b"\0" not in part)
        before, *rest = _PLAIN_CELLS_PATTERN.split(part)
        feed(before)
        for cells, after in zip(rest[::2], rest[1::2]):
            if is_plain and len(started) == 1 and last_markup == last_row:
                started[0] += [
                    {"Data": text}
                    for text in _PLAIN_TEXT_PATTERN.findall(cells.decode())
                ]
            else:
                feed(cells)
            feed(after)

    parser = expat.ParserCreate()
    parser.XmlDeclHandler = lambda _, code, __: plain_only_if(
        not code or code.upper() == "UTF-8"
    )
    parser.StartDoctypeDeclHandler = lambda *_: plain_only_if(False)
    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CharacterDataHandler = texts.append
    pending = 0
    for chunk in chunks:
        for first in range(0, len(chunk), BATCH_BYTES):
            read(part := chunk[first : first + BATCH_BYTES])
            pending += len(part)
            if pending >= BATCH_BYTES and finished:
                yield finished
                finished, pending = [], 0
    parser.Parse(b"", True)
    if finished:
        yield finished
