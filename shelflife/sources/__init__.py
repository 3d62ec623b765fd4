"""Reading delivered files and reading and writing the raw, processed and warehouse tables."""
