"""Raw-file sources: recursive file scans, manifest-driven event loads and key-name song loads."""
