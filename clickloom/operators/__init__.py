"""Generic distributed operators that do not depend on any specific table."""
