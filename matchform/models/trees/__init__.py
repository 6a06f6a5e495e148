"""Decision trees and forests: growth, pruning and tuning."""
