from tests.conftest import spark  # the shared session fixture

__all__ = ["spark"]
