"""Structured Streaming versions of the incremental loads: lab staging,
daily fluid balance, ICU journey upserts and abnormal-result alerts."""

__all__ = [
    
]
