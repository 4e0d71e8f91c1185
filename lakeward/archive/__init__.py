"""Copy parent and child rows from the source to the lake. Any job can be rerun or restarted without duplicating rows."""
