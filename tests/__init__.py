"""Tests for fleetledger. All VINs, license plates, suppliers and invoices are synthetic."""
