"""Array expressions that scale to a million elements per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it and taking a substring scans the string, so both are done in chunks.
CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark doesn't eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregate of an integer array under `combine`: n + 1 values, starting with zero."""

    def scan_element(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

    def scan_chunk(acc: Column, chunk: Column) -> Column:
        scanned = F.aggregate(
            chunk, F.slice(F.element_at(acc, -1), -1, 1), scan_element
        )
        return F.concat(acc, F.array(F.slice(scanned, 2, CHUNK_SIZE)))

    return F.flatten(
        F.aggregate(_chunk_array(numbers), F.array(F.array(F.lit(0))), scan_chunk)
    )


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each [`start`, `end`) span. Spans are sorted and use 0-based code point offsets."""

    def slice_text(string: Column, start: Column, end: Column) -> Column:
        return string.substr(start + 1, end - start)

    def extract_chunk(chunk: Column) -> Column:
        offset = F.get(chunk, 0)["start"]
        return let(
            slice_text(text, offset, F.array_max(chunk["end"])),
            lambda chunk_text: F.transform(
                chunk,
                lambda span: slice_text(
                    chunk_text, span["start"] - offset, span["end"] - offset
                ),
            ),
        )

    return F.flatten(F.transform(_chunk_array(spans), extract_chunk))


def _chunk_array(values: Column) -> Column:
    def split_into_chunks(array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(CHUNK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(array, start, CHUNK_SIZE))

    return let(values, split_into_chunks)
