"""Column expressions shared by the sources, operators and streams."""
from streamlake.functions.json_decode import decode_lines
from streamlake.functions.names import canonical_names, canonicalize
from streamlake.functions.paths import folder_prefixes, last_folder_name, log_offset

__all__ = [
    "canonical_names",
    "canonicalize",
    "decode_lines",
    "folder_prefixes",
    "last_folder_name",
    "log_offset",
]
