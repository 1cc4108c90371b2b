"""Column expressions shared by the jobs: feed JSON access, text folding, exact means."""
