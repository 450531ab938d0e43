"""Link claims to evidence, flag items for manual review, and evaluate the rules and model against human labels."""
