"""Named jobs: each reads the tables below a folder and runs its operators."""
