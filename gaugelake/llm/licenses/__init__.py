"""Licence notice detection for documents."""

from gaugelake.llm.licenses.scan import (
    LicenseScanner,
    scan_licenses,
    train_license_scanner,
)

__all__ = ["LicenseScanner", "scan_licenses", "train_license_scanner"]
