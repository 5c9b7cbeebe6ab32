"""Column expression helpers. All use Spark's built-in expressions, avoiding per-row Python execution."""
