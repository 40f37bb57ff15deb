"""SQL identifier quoting."""


def quoted(identifier: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + identifier.replace("`", "``") + "`"
