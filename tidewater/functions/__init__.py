"""Column-expression builders.  Everything here returns a ``Column`` and runs
inside whole-stage code generation; nothing calls back into Python."""
