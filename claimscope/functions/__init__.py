"""Column expressions and null-policy aggregates (all JVM-side, no Python UDFs)."""

from claimscope.functions.columns import *
from claimscope.functions.aggregates import *
