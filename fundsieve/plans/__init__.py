"""Query plan utilities that keep work balanced across the cluster under data skew."""
