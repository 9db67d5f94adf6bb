"""Helpers for safely embedding untrusted identifiers and values in Spark SQL."""


def quote_identifier(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`{}`".format(name.replace("`", "``"))


def reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    """Return `base_name`, numbered on collision, and add it to the lowercase set `used_names`."""
    name, suffix = base_name, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{base_name}_{suffix}"
    used_names.add(name.lower())
    return name


def literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping `$` to prevent `${...}` substitution."""
    return "'{}'".format(
        text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )
