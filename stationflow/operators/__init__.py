"""DataFrame transformations.

Generic utilities: ``rows``, ``keys``, ``timeline``, ``ranking``, ``nearest``, ``panels``, ``compare`` and
``checks``. The other modules each hold the business logic for one domain. All are independent of storage.
"""
