"""SQL rounding expressions for comparing monetary amounts.

Floating-point sums depend on summation order, and therefore on partitioning. These expressions round away the least
significant digits so that equal amounts compare as equal in every run.
"""


def round_for_comparison(amount: str) -> str:
    """Return SQL that rounds the amount to six decimal places."""
    return f"round({amount}, 6)"


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds to cents, removing floating-point error first so that half a cent always rounds up."""
    return f"round(round({amount}, 8), 2)"
