"""DuckDB statement of the JSON acceptance rules, used to state the ingest and decode results
independently of Spark in the tests.

``accepted_json_sql`` selects the accepted records of a relation holding JSON text, with their
typed fields and ``rt`` (the event time): a JSON object; declared fields matched by exact name;
integers as JSON integers or digit strings within 64 bits; strings or null; a real event time
``yyyy-MM-dd HH:mm:ss`` with at most three fraction digits. Landed files require every field
(explicit null allowed except the time) and ignore other fields; messages allow absent fields
(read as null, except the time) and reject other fields.
"""

from __future__ import annotations

from plantflow.schemas import RecordLayout

_TIME_SHAPE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,3})?'"


def accepted_json_sql(
    source: str, text: str, keep: list[str], layout: RecordLayout, require_all_fields: bool, reject_unknown_fields: bool
) -> str:
    """``(SELECT keep..., fields..., rt FROM source WHERE <accepted>)`` for JSON in ``text``."""
    conds = [f"{text} IS NOT NULL", f"NOT regexp_full_match({text}, '\\s*')", f"json_valid({text})",
             f"json_type({text}) = 'OBJECT'"]
    if reject_unknown_fields:
        declared = ", ".join(f"'{n}'" for n in layout.names)
        conds.append(f"list_has_all([{declared}], json_keys({text}))")
    cols = list(keep)
    for name, kind in layout.fields:
        kind_of = f"json_type({text}, '$.{name}')"
        value = f"json_extract_string({text}, '$.{name}')"
        present = f"json_exists({text}, '$.{name}')"
        if kind == "int":
            ok = (
                f"({kind_of} = 'NULL' OR ({kind_of} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({value} AS BIGINT) IS NOT NULL)"
                f" OR ({kind_of} = 'VARCHAR' AND regexp_full_match({value}, '-?[0-9]+')"
                f" AND TRY_CAST({value} AS BIGINT) IS NOT NULL))"
            )
            cols.append(f"TRY_CAST({value} AS BIGINT) AS {name}")
        elif kind == "string":
            ok = f"{kind_of} IN ('VARCHAR', 'NULL')"
            cols.append(f"{value} AS {name}")
        else:
            padded = (
                f"CASE WHEN strpos({value}, '.') > 0 THEN split_part({value}, '.', 1) || '.' || "
                f"rpad(split_part({value}, '.', 2), 3, '0') ELSE {value} || '.000' END"
            )
            parsed = (
                f"CASE WHEN {kind_of} = 'VARCHAR' AND regexp_full_match({value}, {_TIME_SHAPE}) "
                f"THEN try_strptime({padded}, '%Y-%m-%d %H:%M:%S.%g') END"
            )
            ok = f"({parsed}) IS NOT NULL"
            cols.append(f"{value} AS {name}")
            cols.append(f"{parsed} AS rt")
        if require_all_fields or kind == "time":
            conds.append(f"{present} AND {ok}")
        else:
            conds.append(f"(NOT {present} OR {ok})")
    return f"(SELECT {', '.join(cols)} FROM {source} WHERE {' AND '.join(conds)})"
