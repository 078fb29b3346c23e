"""Cache large column expressions to avoid rebuilding them for every micro-batch."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once[T](func: Callable[..., T]) -> Callable[..., T]:
    """Cache the expressions that ``func`` returns, keyed by its hashable arguments.

    Each column operation is a round trip to the JVM, and thousands of them take longer than
    processing a small batch. Columns are bound to that JVM, so they are cached per SparkContext.
    """

    @lru_cache
    def build_cached(_: SparkContext, *args: Hashable) -> T:
        return func(*args)

    @wraps(func)
    def wrapper(*args: Hashable) -> T:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
