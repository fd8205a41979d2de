"""Domain-agnostic DataFrame operators. All of them tolerate hot keys."""
