"""PySpark jobs for wholesale-distribution ERP data: manifests, supersession, print attribution, back office."""
