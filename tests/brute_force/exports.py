from __future__ import annotations

from functools import cache

from tests.brute_force import values as v
from tillflow.catalog import PRODUCTS, TABLES

_MISSING_VALUES = {"", "NA", "N/A", "NaN", "nan", "NULL", "null"}


def _split_csv_line(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line.removesuffix("\r"):
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state = "start"
            fields.append("")
        elif char == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + (
                '"' if state == "closed" else ""
            )
        elif char == '"' or state == "closed":
            return None
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return None if state == "quoted" else fields


def _files(data) -> dict[str, dict[int, str]]:
    files = v.group_by(data.rows("export_lines"), lambda row: row["file_path"])
    return {
        path: dict(sorted((row["line_no"], row["line"]) for row in files[path]))
        for path in sorted(files)
    }


def _get_file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


@cache
def _parse_csv_files(data) -> list[tuple[str, list[str], dict[int, list | None]]]:
    """Return each CSV file's path, header and values by line number, with None for malformed lines."""
    files = []
    for path, lines in _files(data).items():
        header = (
            _split_csv_line(lines.pop(1))
            if ".csv" in _get_file_name(path) and 1 in lines
            else None
        )
        if header:
            rows = {
                line_no: _split_csv_line(line) or [] for line_no, line in lines.items()
            }
            values = {
                line_no: (
                    [None if text in _MISSING_VALUES else text for text in row]
                    if len(row) == len(header)
                    else None
                )
                for line_no, row in rows.items()
            }
            files.append((path, header, values))
    return files


def _all_match_type(texts, data_type: str) -> bool:
    return all(
        v.typed(text, data_type) is not None for text in texts if text is not None
    )


def convert_csv_exports(data):
    for path, header, lines in _parse_csv_files(data):
        output_name = (
            _get_file_name(path)
            .replace("shop_", "")
            .replace("_dataset", "")
            .replace(".csv", ".json")
        )
        output_path = path.removesuffix(_get_file_name(path)) + output_name
        for i, column in enumerate(header):
            texts = {line_no: row[i] for line_no, row in lines.items() if row}
            is_numeric = _all_match_type(texts.values(), "double")
            for line_no, text in texts.items():
                value = (None, v.typed(text, "double")) if is_numeric else (text, None)
                yield path, line_no, i + 1, output_path, column, *value


def infer_export_schemas(data):
    columns = [
        (_get_file_name(path), column, [row[i] for row in lines.values() if row])
        for path, header, lines in _parse_csv_files(data)
        for i, column in enumerate(header)
    ]
    for group, files in v.group_by(columns, lambda column: column[:2]).items():
        values = [text for *_, texts in files for text in texts]
        non_null = [text for text in values if text is not None]
        matching_types = [
            data_type
            for data_type in ("integer", "double", "timestamp", "string")
            if _all_match_type(non_null, data_type)
        ]
        max_length = max(map(len, non_null), default=None)
        inferred_type = matching_types[0] if non_null else "empty"
        yield *group, len(files), values.count(None), len(non_null), len(
            set(non_null)
        ), max_length, inferred_type


def load_exports_to_tables(data):
    tables = {table.export_file: table for table in TABLES}
    loaded_keys = set()
    for path, header, lines in _parse_csv_files(data):
        table = tables.get(_get_file_name(path))
        for line_no, row in lines.items() if table else ():
            fields = dict(zip(map(str.lower, header), row or []))
            error = v.find_first_error(table, fields)[0] if row else "broken_line"
            if error:
                yield path, line_no, table.name, error, None
            else:
                key = v.get_primary_key(table, v.cast_row(table, fields))
                yield path, line_no, table.name, (
                    "duplicate" if (table.name, key) in loaded_keys else "loaded"
                ), v.row_key(key)
                loaded_keys.add((table.name, key))


def read_json_array_files(data):
    for path, lines in _files(data).items():
        elements = (
            v.parse_json("\n".join(lines.values()))
            if _get_file_name(path) == "products.json"
            else None
        )
        for element_no, element in enumerate(
            elements if isinstance(elements, list) else [], start=1
        ):
            yield path, element_no, *v.cast_row(
                PRODUCTS, v.extract_raw_fields(element)
            ).values()
